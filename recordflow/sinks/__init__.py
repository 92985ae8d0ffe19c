"""Writers: CSV export, the keyed last-write-wins table and row publishing."""
