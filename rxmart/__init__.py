"""rxmart: commercial prescription-sales analytics on Spark.

The library builds territory sales facts, ranks specialty customers over a
geographic hierarchy, compares successive data loads and maintains slowly
changing customer dimensions. Every step is a DataFrame transformation that
Spark plans and distributes; nothing is collected to the driver except
bounded configuration lists.
"""

from rxmart.context import RunContext

__all__ = ["RunContext"]
