SELECT id, first_name, surname, email AS personal_email FROM cardholders
