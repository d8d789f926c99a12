-- uses: _sessions
SELECT * FROM sessions
