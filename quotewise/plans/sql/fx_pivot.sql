SELECT * FROM fx_pivot
