"""Layer builders and query plans over the banking feeds."""
