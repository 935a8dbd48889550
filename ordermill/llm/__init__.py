"""Text-corpus operators: cleaning, deduplicating, mixing and tokenizing training documents.

Every operator takes DataFrames and returns a DataFrame; the functions that
read whole tables take ``(spark, tables)``, where ``tables`` is the folder that
holds them.
"""
