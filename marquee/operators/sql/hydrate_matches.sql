-- include: _search
SELECT * FROM hydrated
