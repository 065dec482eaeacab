"""clinicflow: a PySpark engine that turns landed HL7 FHIR data into analytics tables.

Layers, each a set of ``DataFrame -> DataFrame`` operators:

* ``sources``   landing data (tables or directories) to validated documents
* ``operators`` Bronze (raw resources and quarantine), Silver (flattened tables),
  quality checks, OMOP-style mapping, Gold analytics and dashboard reports
* ``plans``     stage jobs that store their tables, and the whole run
* ``sinks``     catalog publishing and JSON export
* ``streaming`` continuous NDJSON ingest into Bronze
"""

from clinicflow.config import RunConfig

__all__ = ["RunConfig"]
