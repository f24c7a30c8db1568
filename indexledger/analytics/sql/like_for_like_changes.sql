WITH amounts AS (
    SELECT index_code, session_date AS held_on, ticker, company, sector,
           quantity AS once, sum(quantity) AS reported
    FROM history WHERE company IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT held_on AS session_date, lag(held_on) OVER (ORDER BY held_on) AS previous_date
    FROM (SELECT DISTINCT held_on FROM amounts) QUALIFY previous_date IS NOT NULL
),
sides AS (
    SELECT *, if(held_on = session_date, 1, -1) AS side,
           count(DISTINCT held_on) OVER (PARTITION BY session_date, index_code) AS collected_dates,
           count(DISTINCT held_on) OVER (PARTITION BY session_date, index_code, ticker, company)
               AS held_dates
    FROM (SELECT session_date, unnest([session_date, previous_date]) AS held_on FROM steps)
    JOIN amounts USING (held_on)
)
SELECT session_date, company, sum(side * reported)::BIGINT AS reported_change,
       reported_change - sum(side * once)::BIGINT AS duplicate_effect,
       sum(if(collected_dates = 1, side * once, 0))::BIGINT AS coverage_effect,
       sum(if(held_dates < collected_dates, side * once, 0))::BIGINT AS presence_effect,
       reported_change - duplicate_effect - coverage_effect - presence_effect
           AS like_for_like_change
FROM sides GROUP BY 1, 2
HAVING (duplicate_effect, coverage_effect, presence_effect, like_for_like_change) <> (0, 0, 0, 0)
