WITH placed AS (
    SELECT obs_id, date_time, row_number() OVER (ORDER BY date_time, obs_id) - 1 AS position,
           if(position < count(*) OVER () * 4 // 5, 'train', 'test') AS split
    FROM {{training_matrix}}
)
SELECT *, if(split = 'train', ntile(3) OVER (PARTITION BY split ORDER BY position) - 1, NULL)::INT
           AS fold
FROM placed
