"""Views of account holdings and linked accounts, covering all accounts, requested or not."""
