"""lakekit: lakehouse data-engineering jobs expressed as Spark DataFrame plans.

Subpackages
-----------
sources    reading and writing tables, landing files, JSON mappings, versioned tables
functions  column expressions: strict date parsing, text predicates, masks, fingerprints
operators  DataFrame -> DataFrame building blocks: cleaning, joins, keyed windows,
           merges, change data, slowly changing dimensions, protection, layout,
           quality and run-log analytics, maintained aggregates
streaming  Structured Streaming jobs built from the same operators
plans      the ready-made jobs over the retail, customer, bike, sensor and run-log tables
"""

__version__ = "0.1.0"
