"""Lending and circulation analytics and ledger jobs on Spark DataFrames."""
