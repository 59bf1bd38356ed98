"""Training-data operators over document, page and embedding tables.

Each module holds one operator: functions over DataFrames with every limit as an
argument, and one ``run_*`` function that applies it to the tables of a folder.
"""
