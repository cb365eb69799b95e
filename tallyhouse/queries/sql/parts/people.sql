-- uses: contact_versions
SELECT * FROM contact_versions WHERE age = 'old' AND NOT is_company
