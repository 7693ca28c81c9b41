"""Generate work orders and the document catalog from templates or with a text model."""
