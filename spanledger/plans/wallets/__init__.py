"""Wallet analytics: bridge usage history and the transfer graph."""
