"""DataFrame-to-DataFrame operators over entity-keyed panels."""
