-- uses: directory_versions
SELECT * EXCLUDE (age) FROM directory_versions WHERE age = 'old'
