"""File readers and writers for landed pages, sheets, stored tables and the outbox."""
