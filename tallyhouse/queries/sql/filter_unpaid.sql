SELECT * FROM purchases WHERE paid_status = 'Nicht gezahlt'
