"""JVM-native column expressions that return null instead of failing on invalid input."""
