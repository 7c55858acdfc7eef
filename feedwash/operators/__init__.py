"""Table-level operators: column sets, counts and profiles, reports, landings, audits, merges."""
