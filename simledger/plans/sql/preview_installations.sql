SELECT * FROM installs
