"""Writers: delimited text partitions, partitioned tables and catalog sync."""
