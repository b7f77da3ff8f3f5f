SELECT movie_id,
  CASE WHEN runtime BETWEEN 0 AND 80 THEN 'very_short' WHEN runtime > 80 AND runtime <= 100 THEN 'short'
       WHEN runtime > 100 AND runtime <= 120 THEN 'medium' WHEN runtime > 120 AND runtime <= 150 THEN 'long'
       WHEN runtime > 150 AND runtime <= 999 THEN 'epic' ELSE 'unknown' END AS runtime_bucket,
  CASE WHEN release_year BETWEEN 1880 AND 1990 THEN 'classic' WHEN release_year > 1990 AND release_year <= 2000 THEN '90s'
       WHEN release_year > 2000 AND release_year <= 2010 THEN '2000s' WHEN release_year > 2010 AND release_year <= 2018 THEN '2010s'
       WHEN release_year > 2018 AND release_year <= 2023 THEN 'late_2010s' WHEN release_year > 2023 AND release_year <= 2030 THEN 'recent'
       ELSE 'unknown' END AS year_bucket,
  CASE WHEN average_rating BETWEEN 0 AND 5 THEN 'low' WHEN average_rating > 5 AND average_rating <= 7 THEN 'mid'
       WHEN average_rating > 7 AND average_rating <= 8.4 THEN 'high' WHEN average_rating > 8.4 AND average_rating <= 10 THEN 'elite'
       ELSE 'unknown' END AS rating_bucket,
  CASE WHEN popularity_score BETWEEN 0 AND 10 THEN 'niche' WHEN popularity_score > 10 AND popularity_score <= 40 THEN 'known'
       WHEN popularity_score > 40 AND popularity_score <= 80 THEN 'popular'
       WHEN popularity_score > 80 AND popularity_score <= 999999 THEN 'blockbuster' ELSE 'unknown' END AS popularity_bucket
FROM (SELECT DISTINCT * FROM movies)
