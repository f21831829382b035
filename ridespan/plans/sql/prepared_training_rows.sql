WITH {kept}
SELECT {features}, duration FROM kept
