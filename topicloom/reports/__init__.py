"""Read-only analyses of matches, answers, staging and the vault."""
