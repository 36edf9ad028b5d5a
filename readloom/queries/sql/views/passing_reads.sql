SELECT * FROM checked_reads WHERE is_passing
