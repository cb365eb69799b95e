-- uses: possible_guests, charges
SELECT * FROM possible_guests SEMI JOIN charges USING (first_name, last_name)
