"""Read-only checks, audits and business reports, implemented as DataFrame transformations."""
