"""Publishing: quarter-partitioned tables and single-member ZIP archives."""
