-- uses: _personal
SELECT * EXCLUDE (ord) FROM personal
