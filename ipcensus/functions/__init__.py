"""JVM-native column expressions for file names, IP addresses, CSV parsing and UTC dates."""
