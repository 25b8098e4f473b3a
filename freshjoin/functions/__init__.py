"""Row-level expressions. All use Spark SQL built-ins, so they run entirely in the JVM."""
