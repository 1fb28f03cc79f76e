"""Column functions: event-time parsing and JSON line inspection."""
