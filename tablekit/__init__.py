"""tablekit: reusable DataFrame jobs for loading, cleaning, reshaping, versioning and
streaming tabular data on Apache Spark.

Every public function takes and returns Spark DataFrames (or paths) so that the work
stays inside Spark's optimizer and runs distributed; nothing is gathered on the
driver except bounded metadata such as schemas, file lists and table specs.
"""

__version__ = "0.1.0"
