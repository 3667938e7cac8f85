-- uses: _dataset
SELECT * FROM clientes_clean
