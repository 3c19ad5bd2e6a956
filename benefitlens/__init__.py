"""benefitlens: Spark DataFrame jobs for health-plan transition research and
for turning model-extracted enforcement text into typed tables.

Sub-packages:

* ``sources``   -- readers for the input tables, delimited crosswalk files and
                   XML data dictionaries.
* ``functions`` -- column expressions (state names, NULL tokens, JSON cleaners,
                   text templates).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs that read a folder of tables and return
                   (and where needed write) result tables.
* ``streaming`` -- Structured Streaming jobs and the keyed tables they
                   share with the batch upserts.
"""

__version__ = "0.1.0"
