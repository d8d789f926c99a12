-- uses: _weekly
SELECT * FROM weekly_trends
