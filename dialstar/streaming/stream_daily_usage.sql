-- uses: daily_usage
SELECT * FROM daily_usage
