"""Export tables in a wide-column layout for bulk loading and serving."""
