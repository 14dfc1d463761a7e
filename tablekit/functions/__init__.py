"""Column functions: text, cleaning, dates, file lineage and seeded generators."""
