WITH gaps AS (
    SELECT
        vendorid, pickup AS gap_start,
        lead(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT vendorid, pickup FROM clean_trips WHERE vendorid IS NOT NULL)
    QUALIFY gap_end IS NOT NULL
)
SELECT
    vendorid,
    CAST(row_number() OVER (PARTITION BY vendorid ORDER BY gap_seconds DESC, gap_start) AS INT)
        AS gap_rank,
    gap_start, gap_end, gap_seconds
FROM gaps
QUALIFY gap_rank <= 10
