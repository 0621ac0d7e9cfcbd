-- uses: silver_clean
WITH areas AS (
    SELECT
        issue_year,
        sum(funded_amnt) AS amount,
        sum(amount) OVER (PARTITION BY issue_year) AS total,
        row_number() OVER largest_first AS position,
        sum(amount) OVER largest_first AS so_far
    FROM silver_clean
    WHERE zip_code <> '' AND funded_amnt > 0
    GROUP BY issue_year, zip_code
    WINDOW largest_first AS (PARTITION BY issue_year ORDER BY sum(funded_amnt) DESC, zip_code)
)
SELECT
    issue_year,
    count(*) AS areas,
    sum((amount / total) ^ 2) AS herfindahl,
    sum(amount / total) FILTER (position <= 10) AS top_ten_share,
    min(position) FILTER (so_far * 2 >= total) AS areas_for_half
FROM areas
GROUP BY issue_year
