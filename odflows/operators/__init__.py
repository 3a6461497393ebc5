"""DataFrame operators over routes, openings, listings and reports."""
