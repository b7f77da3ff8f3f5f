-- include: _predictions
SELECT * FROM predictions
