"""DataFrame → DataFrame building blocks of the sales, target, calendar, invoice and feed reports."""
