from epipulse.cli import main

main()
