FROM raw_vaccinations WHERE contains(concat(*COLUMNS(*)), '|')
