-- uses: contact_versions
SELECT * EXCLUDE (age, is_company, contact_group) FROM contact_versions WHERE age = 'old'
