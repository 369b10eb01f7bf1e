"""Jobs over a folder of raw tables: each takes (spark, data_dir, parameters) and returns a DataFrame.

The defaults pick reference dates inside the data: features at 2023-07-01, a
nine-month panel from 2023-01-01 to 2023-09-01 whose last label window ends
2023-12-01, and scoring at 2023-10-01.
"""
