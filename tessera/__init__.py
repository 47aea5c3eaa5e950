"""tessera: marketplace and tabular-learning data jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- table loading, CSV / text / vector-store sinks and file listings.
* ``functions`` -- column expressions (safe arithmetic, seeded hashes, colour maths).
* ``operators`` -- reusable DataFrame -> DataFrame transformations and fitted encoders.
* ``plans``     -- end-to-end jobs that bind operators to the auction, retail, credit,
  housing, gesture and chat tables.
* ``streaming`` -- Structured Streaming forms of the stateful jobs.
"""

__version__ = "0.1.0"
