"""DataFrame-to-DataFrame operators: rules, scores, profiles, diagnostics, scans, cleaning, warehouse."""
