"""starweave: a PySpark star-schema builder for multi-system operational extracts.

It cleans keys, stitches contact and location identities across systems,
chooses golden records, builds dimensions and facts (including a
point-in-time contract lookup), checks keys and publishes tables by full
refresh or upsert with schema evolution and a load audit.
"""

__version__ = "0.1.0"
