SELECT *, NULL::DATE AS fecha_actual FROM credit_cards
