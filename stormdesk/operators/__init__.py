"""DataFrame -> DataFrame operators.

Operators build plans and leave reading and saving tables to `sources` and
`plans`.  The exceptions are small and deliberate: incident grouping writes
each round's labels to the shared workspace to cut lineage, insert checks
fetch three counts before accepting a batch, and model fits run Spark ML
jobs and return their metrics as a small DataFrame.
"""
