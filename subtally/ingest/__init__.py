"""Parse raw inbound records into typed rows that satisfy the table constraints."""
