"""Readers and writers: raw trip exports, message topics and lake tables."""
