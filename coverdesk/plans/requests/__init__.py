"""Request tracker queries: the accounts that sellers request and the analysts assigned to them."""
