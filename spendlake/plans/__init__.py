"""End-to-end jobs that load the tables, update them, and migrate them to other stores."""
