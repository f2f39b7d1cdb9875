"""Reading delivered report files, parsing them, and day-partitioned tables."""
