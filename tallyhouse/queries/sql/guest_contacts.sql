-- uses: possible_guests, fees
SELECT * FROM possible_guests SEMI JOIN fees USING (first_name, last_name)
