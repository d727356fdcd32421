SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS listings,
       median(CAST(price AS DOUBLE) / CAST(square_meters AS DOUBLE)) FILTER (price > 0 AND square_meters > 0) AS median_ppm2
FROM (SELECT price, square_meters, CAST(latitude AS DECIMAL(18, 8)) AS latitude, CAST(longitude AS DECIMAL(18, 8)) AS longitude
      FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0))
GROUP BY ALL
