SELECT first_name, last_name, gender, if(gender = 'Männlich', 'Herr', 'Frau') AS salutation
FROM roster
