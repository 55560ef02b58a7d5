"""Graph audits and exports."""
