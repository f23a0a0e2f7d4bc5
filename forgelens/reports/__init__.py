"""Reports on the event tables, each implemented as a DataFrame transformation."""
