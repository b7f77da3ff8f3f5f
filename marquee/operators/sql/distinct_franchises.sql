SELECT (row_number() OVER (ORDER BY media_franchise COLLATE "C"))::INT AS rank, media_franchise
FROM (SELECT DISTINCT media_franchise FROM franchises WHERE media_franchise IS NOT NULL)
