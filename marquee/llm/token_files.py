"""Token ids in compact binary files.

Ids are renumbered by how often the whole corpus uses them, the most frequent
first, and each rank is written in one to four bytes.  The byte lengths stand
apart from the bytes themselves: every control byte holds the lengths of four
ranks, two bits each, low bits first.  A reader looks the lengths up in a table
and gathers all ranks of a document at once.

A token store is a folder with two Parquet tables, so that any cluster file
system can hold it and lost tasks are simply written again:

``ranks``: ``rank`` and ``token``, the id that the rank stands for.
``documents``: one row per document in order over the part files,
with ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
``control`` and ``data``.

Every document ends with the end id; a null or empty text is that id alone.
Rows with a null id come first.  Repeated rows are written each time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm.tables import stored
from marquee.session import run_folder

END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
REMEMBERED = 2_000_000  # pieces of text whose ids a worker keeps

# A byte-level BPE tokenizer always starts a new token where white space follows
# other text, so texts can be cut before single spaces.  A cut inside a longer
# run of white space could split one token in two.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")

# For each control byte, the byte lengths of its four ranks.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
PACKED = 100  # documents that are packed or read at a time

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """A tokenizer that remembers the ids of pieces that follow a space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # In a byte-level vocabulary every character of a token is one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.kind = np.dtype(np.uint16 if len(self.sizes) <= 2**16 else np.uint32)

    def plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, self.kind).tobytes() for one in found]

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.  Most are tokenized as one text and
        told apart by the bytes that their tokens stand for."""
        joined, rest = [], []
        for piece in pieces:
            # Pieces that begin and end with text can stand one after the other,
            # with spaces between them, and still start new tokens.
            (joined if piece and piece == piece.strip() else rest).append(piece)
        self.known.update(zip(rest, self.plain([" " + piece for piece in rest])))
        for at in range(0, len(joined), 2000):
            part = joined[at : at + 2000]
            ids = np.frombuffer(self.plain([" " + " ".join(part)])[0], self.kind)
            ends = np.cumsum(self.sizes[ids])
            wanted = np.cumsum([len(piece.encode()) + 1 for piece in part])
            cuts = np.searchsorted(ends, wanted) + 1
            if cuts[-1] != len(ids) or (ends[cuts - 1] != wanted).any():
                self.known.update(zip(part, self.plain([" " + piece for piece in part])))
                continue
            data, low = ids.tobytes(), 0
            for piece, high in zip(part, (self.kind.itemsize * cuts).tolist()):
                self.known[piece] = data[low:high]
                low = high

    def encode(self, texts: list[str | None], end_id: int = END_ID) -> list[bytes]:
        """The ids of each text, with the end id, as numbers of type ``kind``."""
        end = self.kind.type(end_id).tobytes()
        cut = [[text or ""] if INNER_SPACE.search(text or "") else (text or "").split(" ") for text in texts]
        first = self.plain([pieces.pop(0) for pieces in cut])
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(list(set().union(*cut).difference(self.known)))
        ids = self.known.__getitem__
        return [b"".join([start, *map(ids, pieces), end]) for start, pieces in zip(first, cut)]


def encoder(path: str) -> Encoder:
    """The worker's own tokenizer for ``path``, loaded once."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _places(counts: np.ndarray) -> np.ndarray:
    """Where the length of each rank stands among the lengths of all documents;
    every document begins a new control byte."""
    room = counts + -counts % 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(room) - room - (np.cumsum(counts) - counts), counts)


def pack_all(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of several documents, whose ranks, all below 2^32,
    follow one another; ``counts`` says how many each has."""
    width = max(1, (int(ranks.max(initial=0)).bit_length() + 7) // 8)
    codes = np.zeros(len(ranks), np.uint8)
    for place in range(1, width):
        codes += ranks >= 1 << 8 * place
    used = np.arange(width, dtype=np.uint8) <= codes[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width][used].tobytes()
    groups = -(-counts // 4)
    padded = np.zeros(4 * groups.sum(), np.uint8)
    padded[_places(counts)] = codes
    control = (padded[::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6).tobytes()
    ends = np.r_[0, np.cumsum(codes, dtype=np.int64) + np.arange(1, len(codes) + 1)][np.r_[0, np.cumsum(counts)]]

    def cut(whole: bytes, at: list[int]) -> list[bytes]:
        return [whole[low:high] for low, high in zip(at, at[1:])]

    return cut(control, np.r_[0, np.cumsum(groups)].tolist()), cut(data, ends.tolist())


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of one document."""
    control, data = pack_all(ranks, np.array([len(ranks)]))
    return control[0], data[0]


def unpack_all(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The ranks of several documents, one after the other."""
    sizes = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].ravel()[_places(counts)]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    found = np.frombuffer(b"".join(data), np.uint8)
    ranks = found[starts].astype(np.uint32)
    for place in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > place)
        ranks[longer] |= found[starts[longer] + place].astype(np.uint32) << np.uint32(8 * place)
    return ranks


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks of one document."""
    return unpack_all([control], [data], np.array([n]))


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    order: list[Column] | None = None,
) -> str:
    """Tokenize all rows into a new token store and return its folder.
    ``tokenizer`` is a tokenizer file that the driver and every executor can open.
    Documents are written by ``order``, or else by their id."""
    folder = folder or run_folder(docs.sparkSession, "tokens")
    kind = encoder(tokenizer).kind

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = encoder(tokenizer).encode(part["text"].tolist(), end_id)
                yield pd.DataFrame({"doc_id": part["doc_id"], "place": range(place, place + len(part)), "ids": ids})
                place += len(part)

    # Rows with one id, or none, may be many; their texts tell them apart.
    order = order or [F.col(id_column).cast("long"), F.xxhash64(text)]
    keys = {f"order_{at}": key for at, key in enumerate(order)}
    # As text, an id keeps its value beside null ones.
    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.col(text).alias("text"), *(key.alias(name) for name, key in keys.items()))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    encoded = ordered.mapInPandas(encode, "doc_id string, place long, ids binary").withColumn("part", F.spark_partition_id())
    encoded = stored(encoded, "tokens")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, sizes = np.zeros(1, np.int64), {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                found = np.bincount(np.frombuffer(b"".join(rows["ids"]), kind), minlength=len(uses))
                found[: len(uses)] += uses
                uses = found
                for part, n in (rows["ids"].str.len() // kind.itemsize).groupby(rows["part"]).sum().items():
                    sizes[part] = sizes.get(part, 0) + n
        tokens = np.flatnonzero(uses)
        yield pd.DataFrame({"kind": "token", "key": tokens, "n": uses[tokens]})
        yield pd.DataFrame({"kind": "part", "key": list(sizes), "n": list(sizes.values())}).astype({"key": "int64", "n": "int64"})

    # One row for each id of the vocabulary and each task of the step before.
    counts = encoded.select("part", "ids").mapInPandas(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).toPandas()
    tokens = counts[counts["kind"] == "token"].sort_values(["n", "key"], ascending=[False, True])["key"].to_numpy()
    parts = counts[counts["kind"] == "part"].sort_values("key")
    starts = dict(zip(parts["key"], parts["n"].cumsum() - parts["n"]))
    rank_of = np.zeros(int(tokens.max(initial=0)) + 1, np.uint32)
    rank_of[tokens] = np.arange(len(tokens))

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = None, 0
        for batch in batches:
            for at in range(0, len(batch), PACKED):
                rows = batch.iloc[at : at + PACKED]
                counts = rows["ids"].str.len().to_numpy(np.int64) // kind.itemsize
                control, data = pack_all(rank_of[np.frombuffer(b"".join(rows["ids"]), kind)], counts)
                places = []
                for of, n in zip(rows["part"], counts.tolist()):
                    if of != part:
                        part, start = of, starts[of]
                    places.append(start)
                    start += n
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "start": places, "n_tokens": counts, "control": control, "data": data})

    schema = "doc_id string, start long, n_tokens long, control binary, data binary"
    whole = encoded.repartitionByRange("part").sortWithinPartitions("part", "place")
    whole.mapInPandas(rows_of, schema).withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(f"{folder}/documents")
    spark = docs.sparkSession
    ranks = pd.DataFrame({"rank": np.arange(len(tokens)), "token": tokens.astype("int64")})
    spark.createDataFrame(ranks, "rank long, token long").coalesce(1).write.parquet(f"{folder}/ranks")
    return folder


def map_documents(spark: SparkSession, folder: str, function, schema: str) -> DataFrame:
    """Read a token store.  ``function`` gets each document's ids as an array
    of 32-bit numbers; ``schema`` names the columns of the tuple it returns,
    which follow ``doc_id``, ``start`` and ``n_tokens``."""
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()
    tokens = ranks["token"].to_numpy().astype("<u4")
    names = [part.split()[0] for part in schema.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PACKED):
                rows = batch.iloc[at : at + PACKED]
                counts = rows["n_tokens"].to_numpy(np.int64)
                ids, ends = tokens[unpack_all(list(rows["control"]), list(rows["data"]), counts)], np.cumsum(counts)
                made = [function(ids[low:high]) for low, high in zip((ends - counts).tolist(), ends.tolist())]
                yield pd.concat([rows[["doc_id", "start", "n_tokens"]].reset_index(drop=True), pd.DataFrame(made, columns=names)], axis=1)

    documents = spark.read.parquet(f"{folder}/documents").withColumn("doc_id", F.col("doc_id").cast("string"))
    found = documents.mapInPandas(read, f"doc_id string, start long, n_tokens long, {schema}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
