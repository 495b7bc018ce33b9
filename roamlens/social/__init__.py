"""Social graph analytics: messages, channels, friend suggestions and the contact graph."""
